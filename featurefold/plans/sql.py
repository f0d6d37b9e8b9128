"""Reference SQL shared by the campaign jobs' SQL statements (DuckDB dialect).

Each job module keeps the full SQL of what it computes beside its code; these are the pieces
they share: the distinct campaigns of both splits and the parsed goal range.
"""

DISTINCT_CAMPAIGNS = """
camp AS (
  SELECT DISTINCT id, 'train' AS split, goal, country, duration, category1, category2,
         html_content, launched_at, creator_id, state
  FROM campaign_train
  UNION ALL
  SELECT DISTINCT id, 'test' AS split, goal, country, duration, category1, category2,
         html_content, launched_at, creator_id, CAST(NULL AS INTEGER) AS state
  FROM campaign_test
)"""

GOAL_BOUNDS = """
goal_parsed AS (
  SELECT *,
    CASE WHEN trim(goal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') = '100000+' THEN 100000::BIGINT
         WHEN regexp_full_match(trim(goal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '[0-9]+-[0-9]+')
         THEN TRY_CAST(split_part(trim(goal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '-', 1) AS BIGINT) END AS lo_raw,
    CASE WHEN trim(goal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') = '100000+' THEN 100000::BIGINT
         WHEN regexp_full_match(trim(goal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '[0-9]+-[0-9]+')
         THEN TRY_CAST(split_part(trim(goal, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '-', 2) AS BIGINT) END AS hi_raw
  FROM camp
),
goal_ranges AS (
  SELECT *,
    CASE WHEN lo_raw IS NOT NULL AND hi_raw IS NOT NULL THEN lo_raw END AS goal_min,
    CASE WHEN lo_raw IS NOT NULL AND hi_raw IS NOT NULL THEN hi_raw END AS goal_max
  FROM goal_parsed
),
ranged AS (
  SELECT *,
    goal_min = 100000 AS goal_upper_flag,
    goal_min = 1 AS goal_lower_flag,
    (goal_min::DOUBLE + goal_max::DOUBLE) / 2 AS goal_mean,
    goal_min::DOUBLE + 0.25 * (goal_max::DOUBLE - goal_min::DOUBLE) AS goal_q25,
    goal_min::DOUBLE + 0.75 * (goal_max::DOUBLE - goal_min::DOUBLE) AS goal_q75
  FROM goal_ranges
)"""

BINS = """
binned AS (
  SELECT *,
    CASE WHEN duration > -1 AND duration <= 30 THEN 'bins_d1'
         WHEN duration > 30 AND duration <= 45 THEN 'bins_d2'
         WHEN duration > 45 AND duration <= 60 THEN 'bins_d3'
         WHEN duration > 60 AND duration <= 100 THEN 'bins_d4'
         ELSE 'nan' END AS bins_duration,
    CASE WHEN goal_max > -1 AND goal_max <= 19999 THEN 'bins_g1'
         WHEN goal_max > 19999 AND goal_max <= 49999 THEN 'bins_g2'
         WHEN goal_max > 49999 AND goal_max <= 79999 THEN 'bins_g3'
         WHEN goal_max > 79999 AND goal_max <= 99999 THEN 'bins_g4'
         WHEN goal_max > 99999 THEN 'bins_g5'
         ELSE 'nan' END AS bins_goal
  FROM ranged
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)
