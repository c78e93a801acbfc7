"""Schemas of the input tables. Timestamps are in UTC, and columns are nullable unless marked NOT NULL."""

SCHEMAS = {
    # Raw text lines from several feeds. ``drop_no`` identifies the batch in which the line arrived.
    "feed_lines": """
        line_id bigint NOT NULL, feed string NOT NULL, line_text string NOT NULL,
        sent_at timestamp_ntz, received_at timestamp_ntz NOT NULL, drop_no int NOT NULL
    """,
    # Manually maintained lookup table. Device types may be duplicated or missing.
    "device_types": "device_type string, type_group string, alarm_above double",
    # Brands supported by the car model predictor, one row per brand.
    "car_brands": "brand string NOT NULL, market_tier string",
    # Queued car model prediction requests. The key is the listing and the value is a JSON object.
    "car_messages": """
        message_id bigint NOT NULL, topic string NOT NULL, partition_no int NOT NULL, msg_offset bigint NOT NULL,
        msg_key string, msg_value string, received_at timestamp_ntz NOT NULL
    """,
    # Change log of the listings. Rows with the same ``fact_id`` are duplicates.
    "car_facts": """
        fact_id bigint NOT NULL, listing string NOT NULL, op string NOT NULL, changed_at timestamp_ntz NOT NULL,
        committed_at timestamp_ntz NOT NULL, writer string NOT NULL, brand string,
        build_year int, engine_cc int, power_kw int, length_mm int, seats int, price int, car_model string
    """,
    # Authors and reformers (members who insert ads into the authors' articles).
    "members": """
        member_id bigint NOT NULL, handle string NOT NULL, member_role string NOT NULL, readers bigint,
        rating double, past_works int, tag_list array<string>, blocked_handles array<string>, blocked_ads array<string>
    """,
    # Ad campaigns, with their bid per thousand views (CPM) and the advertiser's eligibility criteria.
    "campaigns": """
        campaign_id bigint NOT NULL, advertiser_id bigint NOT NULL, ad_name string NOT NULL, bid_cents int NOT NULL,
        deposit_cents bigint, tag_list array<string>, min_readers bigint, min_ability double,
        blocked_handles array<string>, search_phrase string
    """,
    # The authors' articles, which also serve as the text corpus. Some are manually labeled.
    "articles": """
        article_id bigint NOT NULL, author_id bigint NOT NULL, submitted_at timestamp_ntz NOT NULL,
        tag_list array<string>, max_ads int, body string, sentiment int, token_labels array<string>
    """,
    # Attempts to claim an article for a campaign, before limits and eligibility checks are applied.
    "claims": """
        claim_id bigint NOT NULL, article_id bigint NOT NULL, reformer_id bigint NOT NULL, campaign_id bigint NOT NULL,
        claimed_at timestamp_ntz NOT NULL, submitted_at timestamp_ntz, passed boolean
    """,
    # Ad views, clicks and shares. Rows with the same ``event_id`` are duplicates.
    "ad_events": """
        event_id bigint NOT NULL, campaign_id bigint, claim_id bigint, reader_id bigint, kind string NOT NULL,
        occurred_at timestamp_ntz NOT NULL, received_at timestamp_ntz NOT NULL
    """,
    # Center and context embeddings for each word, with dictionary metadata.
    "word_vectors": """
        word string NOT NULL, in_vec array<float> NOT NULL, out_vec array<float> NOT NULL,
        is_function_word boolean NOT NULL, relation_name string, related_word string
    """,
    # Vectors with a class label.
    "embeddings": "vec_id bigint NOT NULL, embedding array<float>, label int",
    # Agent gameplay log. Rows with the same ``episode_id`` and ``frame_no`` are duplicates.
    "game_frames": """
        episode_id bigint NOT NULL, frame_no int NOT NULL, played_at timestamp_ntz NOT NULL,
        agent_version int NOT NULL, state_id bigint NOT NULL, screen array<float> NOT NULL,
        action_no int NOT NULL, reward int, game_over boolean NOT NULL
    """,
}
