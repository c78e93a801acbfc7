"""DuckDB reference SQL that defines the expected results of the marketplace queries in tests."""

_EVENTS = "(SELECT DISTINCT * FROM ad_events)"

_RANKED_CLAIMS = """
SELECT *, (row_number() OVER (PARTITION BY article_id, attempt ORDER BY claimed_at, claim_id))::INT AS place
FROM (SELECT *, row_number() OVER (PARTITION BY article_id, reformer_id ORDER BY claimed_at, claim_id) AS attempt
      FROM claims)
"""

CLAIM_VERDICTS = f"""
SELECT claim_id, article_id, reformer_id,
       CASE WHEN attempt > 1 THEN 'repeat' WHEN place <= 3 THEN 'accepted' ELSE 'full' END AS verdict,
       CASE WHEN verdict = 'accepted' THEN place END AS slot
FROM ({_RANKED_CLAIMS})
"""

OPEN_ARTICLES = f"""
SELECT article_id, author_id, submitted_at, (3 - count(slot))::INT AS free_slots
FROM articles LEFT JOIN ({CLAIM_VERDICTS}) USING (article_id)
WHERE coalesce(max_ads, 1) > 0 GROUP BY ALL HAVING free_slots > 0
"""

SCREENED_CLAIMS = """
SELECT claim_id, CASE
    WHEN author.member_id IS NULL OR reformer.member_id IS NULL OR ad.campaign_id IS NULL THEN 'unknown_party'
    WHEN max_ads <= 0 THEN 'no_ads'
    WHEN list_contains(author.blocked_handles, reformer.handle) THEN 'author_blocks_reformer'
    WHEN list_contains(author.blocked_ads, ad_name) THEN 'author_blocks_ad'
    WHEN list_contains(ad.blocked_handles, author.handle) THEN 'advertiser_blocks_author'
    WHEN list_contains(ad.blocked_handles, reformer.handle) THEN 'advertiser_blocks_reformer'
    WHEN min_readers IS NOT NULL AND coalesce(author.readers < min_readers, true) THEN 'too_few_readers'
    WHEN min_ability IS NOT NULL AND coalesce(reformer.rating < min_ability, true) THEN 'ability_too_low'
    ELSE 'ok' END AS verdict
FROM claims LEFT JOIN articles USING (article_id)
LEFT JOIN members author ON author.member_id = author_id
LEFT JOIN members reformer ON reformer.member_id = reformer_id
LEFT JOIN campaigns ad ON ad.campaign_id = claims.campaign_id
"""

BEST_WORKS = f"""
WITH scored AS (
    SELECT article_id, claim_id, reformer_id,
           coalesce(rating, 0) + least(coalesce(past_works, 0), 100) / 20
           - (epoch_us(submitted_at) - epoch_us(claimed_at)) / 3600e6 / 10 AS score
    FROM ({_RANKED_CLAIMS}) LEFT JOIN members ON member_id = reformer_id
    WHERE attempt = 1 AND place <= 3 AND submitted_at IS NOT NULL AND passed
),
leaders AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS candidates FROM scored
    QUALIFY score >= max(score) OVER (PARTITION BY article_id) - 1e-9
)
SELECT * FROM leaders QUALIFY claim_id = min(claim_id) OVER (PARTITION BY article_id)
"""

UPDATED_RATINGS = f"""
WITH works AS (
    SELECT reformer_id AS member_id, claim_id FROM claims
    UNION SELECT author_id, claim_id FROM claims JOIN articles USING (article_id)
),
days AS (
    SELECT member_id, occurred_at::DATE AS day, count(*) FILTER (kind = 'view') AS views,
           count(*) FILTER (kind = 'click') AS clicks
    FROM works JOIN {_EVENTS} USING (claim_id) GROUP BY ALL HAVING views > 0
),
gains AS (
    SELECT member_id, 0.2 * least(10, 100 * clicks / views)
                      * pow(0.8, row_number() OVER (PARTITION BY member_id ORDER BY day DESC) - 1) AS gain
    FROM days
)
SELECT member_id, member_role, coalesce(rating, 5) AS old_rating, count(gain) AS active_days,
       old_rating * pow(0.8, count(gain)) + coalesce(sum(gain), 0) AS new_rating
FROM members LEFT JOIN gains USING (member_id) GROUP BY member_id, member_role, rating
"""

ELIGIBLE_MEMBERS = """
SELECT campaign_id, member_id, member_role FROM campaigns ad JOIN members
ON NOT coalesce(list_contains(ad.blocked_handles, handle), false) AND CASE member_role
    WHEN 'author' THEN (min_readers IS NULL OR readers >= min_readers)
                       AND NOT coalesce(list_contains(blocked_ads, ad_name), false)
    WHEN 'reformer' THEN min_ability IS NULL OR rating >= min_ability END
"""

SELECTED_ADS = """
WITH written AS (
    SELECT article_id, max_ads, blocked_ads, list_concat(articles.tag_list, members.tag_list) AS tags
    FROM articles LEFT JOIN members ON member_id = author_id
),
wanted AS (SELECT *, lower(trim(unnest(tags), ' ')) AS tag FROM written),
offered AS (SELECT campaign_id, ad_name, bid_cents, lower(trim(unnest(tag_list), ' ')) AS tag FROM campaigns),
matches AS (
    SELECT article_id, campaign_id, max_ads, bid_cents, count(DISTINCT tag)::INT AS shared_tags
    FROM wanted JOIN offered USING (tag)
    WHERE tag <> '' AND NOT coalesce(list_contains(blocked_ads, ad_name), false) GROUP BY ALL
)
SELECT article_id, campaign_id, shared_tags,
       (row_number() OVER (PARTITION BY article_id ORDER BY shared_tags DESC, bid_cents DESC, campaign_id))::INT
       AS place
FROM matches QUALIFY place <= coalesce(max_ads, 1)
"""

DISTINCT_EVENTS = f"SELECT *, occurred_at::DATE AS event_date FROM {_EVENTS}"

HOURLY_DELIVERY = f"""
SELECT campaign_id, date_trunc('hour', occurred_at) AS hour_start, count(*) FILTER (kind = 'view') AS views,
       count(*) FILTER (kind = 'click') AS clicks, clicks / nullif(views, 0) AS click_rate
FROM {_EVENTS} WHERE kind IN ('view', 'click') AND campaign_id IS NOT NULL GROUP BY campaign_id, hour_start
"""

ATTRIBUTED_CLICKS = f"""
SELECT v.event_id AS view_id, c.event_id AS click_id, reader_id, claim_id,
       (epoch_us(c.occurred_at) - epoch_us(v.occurred_at)) // 1000 AS delay_ms
FROM {_EVENTS} v JOIN {_EVENTS} c USING (reader_id, claim_id)
WHERE v.kind = 'view' AND c.kind = 'click'
  AND c.occurred_at BETWEEN v.occurred_at AND v.occurred_at + INTERVAL 1 HOUR
"""

_ACCOUNTS = f"""
WITH opening AS (
    SELECT advertiser_id, (10000 * coalesce(sum(deposit_cents), 0))::BIGINT AS deposit_micros
    FROM campaigns GROUP BY advertiser_id
),
charges AS (
    SELECT event_id, advertiser_id, occurred_at, 10 * bid_cents::BIGINT AS charge_micros
    FROM {_EVENTS} JOIN campaigns USING (campaign_id) WHERE kind = 'view'
)
"""

FINAL_BALANCES = f"""{_ACCOUNTS}
SELECT advertiser_id, deposit_micros, count(event_id) AS views,
       coalesce(sum(charge_micros), 0)::BIGINT AS charged_micros, deposit_micros - charged_micros AS balance_micros
FROM opening LEFT JOIN charges USING (advertiser_id) GROUP BY advertiser_id, deposit_micros
"""

RUNNING_BALANCES = f"""{_ACCOUNTS}
SELECT event_id, advertiser_id, occurred_at, charge_micros,
       (deposit_micros - sum(charge_micros) OVER (PARTITION BY advertiser_id ORDER BY occurred_at, event_id))::BIGINT
       AS balance_micros,
       balance_micros < 0 AS overdrawn
FROM charges JOIN opening USING (advertiser_id)
"""

LEDGER = f"""
WITH billed AS (
    SELECT occurred_at::DATE AS settle_date, advertiser_id, author_id, claims.reformer_id, bid_cents::BIGINT AS bid
    FROM claims SEMI JOIN ({BEST_WORKS}) USING (claim_id)
    JOIN articles USING (article_id) JOIN campaigns USING (campaign_id) JOIN {_EVENTS} USING (claim_id)
    WHERE kind = 'view'
),
entries(settle_date, party_kind, party_id, amount) AS (
    SELECT settle_date, 'advertiser', advertiser_id, -10 * bid FROM billed
    UNION ALL SELECT settle_date, 'author', author_id, 4 * bid FROM billed
    UNION ALL SELECT settle_date, 'reformer', reformer_id, 3 * bid FROM billed
    UNION ALL SELECT settle_date, 'platform', 0, 3 * bid FROM billed
)
SELECT settle_date, party_kind, party_id, count(*) AS views, sum(amount)::BIGINT AS amount_micros
FROM entries GROUP BY ALL
"""

SCREENED_CHARGES = f"""
WITH admitted AS (SELECT claims.* FROM claims JOIN ({SCREENED_CLAIMS}) USING (claim_id) WHERE verdict = 'ok'),
winners AS (WITH claims AS (FROM admitted) FROM ({BEST_WORKS})),
billed AS (
    SELECT occurred_at::DATE AS settle_date, claim_id, article_id, advertiser_id, author_id, reformer_id,
           count(*) AS views, sum(bid_cents)::BIGINT AS bids
    FROM admitted SEMI JOIN winners USING (claim_id)
    JOIN articles USING (article_id) JOIN campaigns USING (campaign_id) JOIN {_EVENTS} USING (claim_id)
    WHERE kind = 'view' GROUP BY ALL
)
SELECT * EXCLUDE bids, 10 * bids AS charge_micros, 4 * bids AS author_micros, 3 * bids AS reformer_micros,
       3 * bids AS platform_micros
FROM billed
"""
