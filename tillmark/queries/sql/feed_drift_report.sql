WITH entries AS (
    SELECT measure, date_trunc('week', received_at)::DATE AS week,
           CASE WHEN isfinite(figure) THEN figure END AS value
    FROM (SELECT 'amount' AS measure, received_at, amount AS figure FROM versions
          UNION ALL SELECT 'ad_spend', received_at, ad_spend FROM campaign_rows
          UNION ALL SELECT 'clicks', received_at, clicks FROM campaign_rows
          UNION ALL SELECT 'conversions', received_at, conversions FROM campaign_rows)
),
-- Each week's rows together with the whole history.
compared AS (
    SELECT measure, weeks.week, value, entries.week IS NOT NULL AS is_fed,
           count(value) FILTER (NOT is_fed) OVER up_to
               / nullif(count(value) FILTER (NOT is_fed) OVER whole, 0)
           - count(value) FILTER (is_fed) OVER up_to
               / nullif(count(value) FILTER (is_fed) OVER whole, 0) AS gap
    FROM (SELECT DISTINCT measure, week FROM entries WHERE week IS NOT NULL) AS weeks
    JOIN entries USING (measure)
    WHERE coalesce(entries.week = weeks.week, true)
    WINDOW whole AS (PARTITION BY measure, weeks.week), up_to AS (whole ORDER BY value)
)
SELECT measure, week, count(value) FILTER (NOT is_fed) AS history_values,
       count(value) FILTER (is_fed) AS feed_values,
       count(*) FILTER (is_fed AND value IS NULL) AS feed_missing, max(abs(gap)) AS distance
FROM compared GROUP BY measure, week
