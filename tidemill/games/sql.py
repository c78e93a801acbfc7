"""DuckDB SQL reference implementations of the game queries, used by the tests."""

_BASE_CTES = """
WITH frames AS (SELECT DISTINCT * REPLACE (coalesce(reward, 0) AS reward) FROM game_frames),
steps AS MATERIALIZED (
    SELECT a.episode_id, a.frame_no, a.played_at, a.state_id, a.action_no, a.reward,
           CASE WHEN NOT a.game_over THEN b.state_id END AS next_state_id
    FROM frames a LEFT JOIN frames b ON b.episode_id = a.episode_id AND b.frame_no = a.frame_no::BIGINT + 1
    WHERE a.game_over OR b.state_id IS NOT NULL
)"""

TRANSITIONS = f"{_BASE_CTES} SELECT * EXCLUDE played_at FROM steps"

RECENT_TRANSITIONS = f"{_BASE_CTES} SELECT * FROM steps WHERE played_at > (SELECT max(played_at) - INTERVAL 7 DAY FROM steps)"

TRANSITION_PROBABILITIES = f"""{_BASE_CTES}
SELECT state_id, action_no, next_state_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY state_id, action_no) AS probability
FROM steps GROUP BY state_id, action_no, next_state_id
"""

MEAN_REWARDS = f"""{_BASE_CTES},
tried AS (SELECT state_id, action_no, count(*) AS frames, sum(reward) AS total FROM frames GROUP BY ALL)
SELECT state_id, action_no, frames, total / frames AS mean_reward, NOT EXISTS (
    SELECT 1 FROM tried b WHERE b.state_id = a.state_id
    AND (b.total * a.frames > a.total * b.frames
         OR b.total * a.frames = a.total * b.frames AND b.action_no < a.action_no)
) AS is_greedy
FROM tried a
"""

FRAME_STACKS = f"""{_BASE_CTES}
SELECT a.episode_id, a.frame_no, flatten(list(b.screen ORDER BY b.frame_no)) AS screens, a.action_no,
       sum(b.reward)::BIGINT AS reward_sum, bool_or(b.game_over) AS game_over
FROM frames a JOIN frames b ON b.episode_id = a.episode_id AND a.frame_no::BIGINT - b.frame_no BETWEEN 0 AND 3
WHERE (a.frame_no::BIGINT + 1) % 4 = 0 GROUP BY a.episode_id, a.frame_no, a.action_no HAVING count(*) = 4
"""

DISCOUNTED_RETURNS = f"""{_BASE_CTES}
SELECT a.episode_id, a.frame_no, sum(b.reward * pow(0.9, b.frame_no::BIGINT - a.frame_no)) AS discounted_return,
       sum(b.reward)::BIGINT AS remaining_reward
FROM frames a JOIN frames b ON b.episode_id = a.episode_id AND b.frame_no >= a.frame_no GROUP BY ALL
"""

AGENT_MEANS = f"""{_BASE_CTES},
episodes AS (
    SELECT arg_min(agent_version, frame_no) AS agent_version, bool_or(game_over) AS finished, sum(reward) AS score,
           sum(reward * pow(0.9, frame_no::BIGINT - first_frame)) AS discounted
    FROM (SELECT *, min(frame_no) OVER (PARTITION BY episode_id) AS first_frame FROM frames) GROUP BY episode_id
)
SELECT agent_version, count(*) AS episodes, count(*) FILTER (finished) AS finished, avg(score) AS mean_score,
       avg(discounted) AS mean_return
FROM episodes GROUP BY agent_version
"""

EPISODE_SCORES = f"""{_BASE_CTES}
SELECT episode_id, count(*) AS frames, sum(reward)::BIGINT AS score, bool_or(game_over) AS finished
FROM frames GROUP BY episode_id
"""

_VALUE_ITERATION_CTES = (
    "values_0 AS (SELECT DISTINCT state_id, 0::DOUBLE AS state_value FROM steps)"
    + "".join(f""",
    values_{iteration + 1} AS MATERIALIZED (
        SELECT state_id, max(worth) AS state_value FROM (
            SELECT s.state_id, avg(reward + 0.9 * coalesce(state_value, 0)) AS worth
            FROM steps s LEFT JOIN values_{iteration} v ON v.state_id = s.next_state_id GROUP BY s.state_id, action_no
        ) GROUP BY state_id
    )""" for iteration in range(10))
)

VALUES_AFTER_TEN_UPDATES = f"""{_BASE_CTES}, {_VALUE_ITERATION_CTES}
SELECT state_id, a.state_value, a.state_value - b.state_value AS last_change
FROM values_10 a JOIN values_9 b USING (state_id)
"""

BELLMAN_TARGETS = f"""{_BASE_CTES}, {_VALUE_ITERATION_CTES}
SELECT episode_id, frame_no, s.state_id, action_no, reward + 0.9 * coalesce(state_value, 0) AS target
FROM steps s LEFT JOIN values_10 v ON v.state_id = s.next_state_id
"""
