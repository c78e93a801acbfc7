"""DuckDB reference queries that define the expected results of the car queries in tests."""

from tidemill.cars.listings import FEATURES


def _build_live_listings_sql(condition: str = "true") -> str:
    return f"""
    SELECT * FROM car_facts WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY listing ORDER BY changed_at DESC, fact_id DESC) = 1 AND op <> 'delete'
    """


_INTEGER_FEATURES_CONDITION = " AND ".join(
    f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> '$.{name}' AS INT) IS NOT NULL"
    for name in FEATURES
)
_FEATURE_VALUES = ", ".join(
    f"CASE WHEN well_formed THEN try_cast(doc ->> '$.{name}' AS INT) END AS {name}"
    for name in FEATURES
)

_COMMON_CTES = f"""
WITH live AS ({_build_live_listings_sql()}),
labelled AS (
    SELECT * FROM live SEMI JOIN car_brands USING (brand)
    WHERE car_model IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
),
training AS (SELECT * FROM labelled WHERE writer <> 'review'),
baseline AS (
    SELECT brand, engine_cc, seats, car_model AS predicted_model, count(*) AS agreeing,
           sum(count(*)) OVER (PARTITION BY brand, engine_cc, seats) AS alike
    FROM training GROUP BY brand, engine_cc, seats, car_model
    QUALIFY row_number() OVER (PARTITION BY brand, engine_cc, seats ORDER BY count(*) DESC, car_model) = 1
),
checked AS (
    SELECT *, json_type(doc, '$.brand') = 'VARCHAR' AND {_INTEGER_FEATURES_CONDITION} AS well_formed
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS doc FROM car_messages)
    WHERE topic IN ('cars_web', 'cars_dealer')
),
requests AS (
    SELECT message_id, msg_key AS listing, received_at,
           CASE WHEN well_formed THEN doc ->> '$.brand' END AS brand, {_FEATURE_VALUES},
           CASE WHEN brand IS NULL THEN 'malformed'
                WHEN brand IN (SELECT b.brand FROM car_brands b) THEN 'accepted' ELSE 'unknown_brand' END AS status
    FROM checked
),
routed AS (
    SELECT *, agreeing / alike AS confidence,
           CASE WHEN status <> 'accepted' THEN 'set_aside'
                WHEN 5 * agreeing > 4 * alike THEN 'warehouse' ELSE 'review' END AS route
    FROM requests LEFT JOIN baseline USING (brand, engine_cc, seats)
)
"""

LABELLED_LISTINGS = f"{_COMMON_CTES} SELECT * FROM labelled"

LOADED_FACTS = """
SELECT DISTINCT fact_id, listing, op, changed_at, car_model, price, changed_at::DATE AS fact_date,
       CASE WHEN committed_at < '2024-03-11' THEN 1 WHEN committed_at < '2024-03-21' THEN 2 ELSE 3 END AS load_no
FROM car_facts
"""

TRAINING_SUMMARY = f"""{_COMMON_CTES}
SELECT brand, car_model, count(*) AS listings, avg(price) AS avg_price,
       count(*) / sum(count(*)) OVER (PARTITION BY brand) AS brand_share
FROM training GROUP BY brand, car_model
"""

STATE_IN_MID_MARCH = f"""
SELECT listing, fact_id, changed_at, brand, car_model, price, versions
FROM ({_build_live_listings_sql("changed_at < '2024-03-15'")})
JOIN (SELECT listing, count(DISTINCT fact_id) AS versions FROM car_facts
      WHERE changed_at < '2024-03-15' GROUP BY listing) USING (listing)
"""

REPAIRED_LISTINGS = f"""
SELECT listing,
       CASE WHEN a.fact_id IS NULL THEN 'restored' WHEN b.fact_id IS NULL THEN 'removed'
            ELSE 'corrected' END AS change_kind,
       a.fact_id AS old_fact_id, a.price AS old_price, b.fact_id AS new_fact_id, b.price AS new_price
FROM ({_build_live_listings_sql()}) a FULL JOIN ({_build_live_listings_sql("writer <> 'sync-1.4'")}) b USING (listing)
WHERE a.fact_id IS DISTINCT FROM b.fact_id
"""

LIVE_LISTINGS = f"SELECT listing, fact_id, changed_at, brand, car_model, price FROM ({_build_live_listings_sql()})"

FACT_TOTALS = """
SELECT changed_at::DATE AS fact_date, brand, count(*) FILTER (committed_at < '2024-03-15') AS batch_facts,
       count(*) FILTER (committed_at >= '2024-03-15') AS speed_facts, count(*) AS facts, avg(price) AS avg_price
FROM (SELECT DISTINCT * FROM car_facts) GROUP BY ALL
"""

TOTALS_PER_STAGE = """
WITH stages(stage, cut_off, arrived_until) AS (
    VALUES (1, DATE '2024-03-08', DATE '2024-03-18'), (2, DATE '2024-03-15', DATE '2024-03-18'),
           (3, DATE '2024-03-15', NULL), (4, DATE '2024-03-22', NULL)
)
SELECT stage, changed_at::DATE AS fact_date, brand, count(*) FILTER (committed_at < cut_off) AS batch_facts,
       count(*) FILTER (committed_at >= cut_off) AS speed_facts, count(*) AS facts, avg(price) AS avg_price
FROM (SELECT DISTINCT * FROM car_facts) JOIN stages ON coalesce(committed_at < arrived_until, true) GROUP BY ALL
"""

# Excludes the throughput rates, which are measured at runtime and cannot be reproduced in SQL.
OFFSETS_PER_TRIGGER = """
WITH arrived AS (
    SELECT CASE WHEN received_at < '2024-03-11' THEN 1 WHEN received_at < '2024-03-21' THEN 2 ELSE 3 END AS trigger_no,
           topic, partition_no, count(*) AS input_rows, max(msg_offset) AS last_offset
    FROM car_messages WHERE topic IN ('cars_web', 'cars_dealer') GROUP BY ALL
)
SELECT trigger_no, topic, partition_no, input_rows,
       max(last_offset) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS start_offset,
       max(last_offset) OVER so_far AS end_offset,
       (sum(input_rows) OVER (PARTITION BY trigger_no, topic))::BIGINT AS source_rows,
       (sum(input_rows) OVER (ORDER BY trigger_no))::BIGINT AS sink_rows
FROM arrived WINDOW so_far AS (PARTITION BY topic, partition_no ORDER BY trigger_no)
"""

VALIDATED_REQUESTS = f"{_COMMON_CTES} SELECT message_id, listing, status, brand, {', '.join(FEATURES)} FROM requests"

MARKET_FEATURES = f"""{_COMMON_CTES}
SELECT message_id, brand, build_year, price, status = 'accepted' AS known_brand, market_tier,
       coalesce(peers, 0) AS peer_listings, peer_avg_price
FROM requests LEFT JOIN car_brands USING (brand)
LEFT JOIN (SELECT brand, build_year, count(*) AS peers, avg(price) AS peer_avg_price
           FROM live WHERE price IS NOT NULL GROUP BY ALL) USING (brand, build_year)
WHERE status <> 'malformed'
"""

BASELINE_ROUTES = f"""{_COMMON_CTES}
SELECT message_id, listing, brand, predicted_model, confidence, route FROM routed WHERE status = 'accepted'
"""

COVERAGE_BY_THRESHOLD = f"""{_COMMON_CTES},
tested AS (SELECT * FROM labelled LEFT JOIN baseline USING (brand, engine_cc, seats) WHERE writer = 'review'),
counted AS (
    SELECT pct::INT AS threshold_pct, (SELECT count(*) FROM tested) AS total, count(listing) AS covered,
           count(*) FILTER (predicted_model = car_model) AS correct
    FROM range(0, 100, 10) t(pct) LEFT JOIN tested ON 100 * agreeing > pct * alike GROUP BY pct
)
SELECT *, covered / nullif(total, 0) AS coverage, correct / nullif(covered, 0) AS accuracy FROM counted
"""

MERGED_TRAINING_TABLE = f"""{_COMMON_CTES}
SELECT listing, brand, car_model, price, CASE writer WHEN 'review' THEN 'review' ELSE 'source' END AS origin
FROM labelled
UNION ALL
SELECT listing, brand, predicted_model, price, 'predicted'
FROM routed ANTI JOIN labelled USING (listing) WHERE route = 'warehouse' AND listing IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing ORDER BY received_at DESC, message_id DESC) = 1
"""

MODEL_GAPS = f"""{_COMMON_CTES}
SELECT brand, count(*) AS messages, count(*) FILTER (status = 'unknown_brand') AS unknown_brand,
       count(*) FILTER (route = 'review') AS to_review, count(*) FILTER (route = 'warehouse') AS to_warehouse,
       to_warehouse / messages AS coverage,
       count(DISTINCT listing) FILTER (
           route <> 'warehouse' AND listing NOT IN (SELECT listing FROM car_facts WHERE writer = 'review')
       ) AS open_listings
FROM routed WHERE status <> 'malformed' GROUP BY brand
"""

WAITING_FOR_REVIEW = f"""{_COMMON_CTES}
SELECT listing, count(*) OVER (PARTITION BY listing) AS requests,
       min(received_at) OVER (PARTITION BY listing) AS waiting_since, brand, predicted_model, confidence,
       CASE WHEN status = 'unknown_brand' THEN status WHEN agreeing IS NULL THEN 'no_prediction'
            ELSE 'low_confidence' END AS reason
FROM routed ANTI JOIN (SELECT listing FROM car_facts WHERE writer = 'review') USING (listing)
WHERE status <> 'malformed' AND route <> 'warehouse' AND listing IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing ORDER BY received_at DESC, message_id DESC) = 1
"""

LISTING_VERSIONS = """
SELECT listing, fact_id, changed_at, brand, car_model, price, writer,
       lead(changed_at) OVER (PARTITION BY listing ORDER BY changed_at, fact_id) AS valid_until
FROM (SELECT DISTINCT * FROM car_facts) QUALIFY op <> 'delete'
"""
