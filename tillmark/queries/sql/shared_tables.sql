-- The input tables with their date text read into "day".
versions AS (
    SELECT *, CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d?-\d\d?')
                    AND transaction_date NOT LIKE '0000%'
                   THEN try_cast(transaction_date AS DATE) END AS day,
           CASE WHEN NOT isnan(amount) THEN amount END AS number,
           coalesce(amount > 0 AND NOT isnan(amount), false) AS good_amount,
           coalesce(contains(customer_email, '@'), false) AS good_email
    FROM (SELECT NULL AS row_id, NULL AS received_at, * FROM raw_transactions
          UNION ALL SELECT * FROM transaction_feed)
),
raw_versions AS (SELECT * FROM versions WHERE row_id IS NULL),
feed_versions AS (SELECT * FROM versions WHERE row_id IS NOT NULL),
usable_versions AS (
    SELECT * FROM versions WHERE row_id IS NULL OR transaction_date IS NULL OR day IS NOT NULL
),
campaign_rows AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') AND date NOT LIKE '0000%'
                   THEN try_cast(date AS DATE) END AS day
    FROM (SELECT NULL AS row_id, NULL AS received_at, * FROM raw_marketing
          UNION ALL SELECT * FROM marketing_feed)
),
marketing AS (SELECT * FROM campaign_rows WHERE row_id IS NULL),
restatements AS (
    SELECT * FROM campaign_rows WHERE row_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, day ORDER BY received_at DESC, row_id DESC) = 1
),

-- Cleaning, of the raw table alone and with the feed.
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY transaction_date DESC NULLS LAST, number DESC NULLS LAST, amount IS NULL,
                 customer_email DESC NULLS LAST) AS row_num
    FROM raw_versions
),
kept AS (
    SELECT order_id, lower(customer_email) AS customer_email, amount, day
    FROM ranked WHERE row_num = 1 AND good_amount AND good_email
),
dated AS (SELECT * FROM kept WHERE day IS NOT NULL),
merged AS (
    SELECT order_id, lower(customer_email) AS customer_email, amount, day FROM usable_versions
    QUALIFY good_amount AND good_email AND row_number() OVER (
        PARTITION BY order_id
        ORDER BY transaction_date DESC NULLS LAST, number DESC NULLS LAST,
                 usable_versions.customer_email DESC NULLS LAST) = 1
),

-- The daily report.
sales AS (
    SELECT day AS date, sum(amount) AS total_revenue, count(*) AS total_orders FROM kept GROUP BY 1
),
spend AS (
    SELECT day AS date, sum(ad_spend) AS total_spend, sum(clicks)::BIGINT AS total_clicks,
           sum(conversions)::BIGINT AS total_conversions
    FROM marketing GROUP BY 1
),
report AS (
    SELECT *, total_revenue / nullif(total_spend, 0) AS roas, total_spend / total_orders AS cpa
    FROM sales JOIN spend USING (date)
),

-- The regression of y on a, b and c by Cramer's rule, for each named set of training days.
training AS (
    SELECT date, total_spend AS a, total_clicks::DOUBLE AS b, total_conversions::DOUBLE AS c,
           roas AS y, row_number() OVER (ORDER BY date) % 5 AS fold
    FROM report
    WHERE isfinite(total_spend) AND isfinite(roas)
      AND total_clicks IS NOT NULL AND total_conversions IS NOT NULL
),
training_sets AS (
    SELECT 'all' AS name, 0.0 AS penalty, * FROM training
    UNION ALL
    SELECT 'before ' || month, 0.0, training.*
    FROM (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM training)
    JOIN training ON date < month
    UNION ALL
    SELECT 'without ' || held_out, pow(10, exponent), training.*
    FROM (SELECT unnest(range(5)) AS held_out, exponent FROM range(-3, 2) AS powers(exponent))
    JOIN training ON fold <> held_out
),
moments AS (
    SELECT name, penalty, count(*) AS days, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
           var_pop(a) * (1 + penalty) AS aa, var_pop(b) * (1 + penalty) AS bb,
           var_pop(c) * (1 + penalty) AS cc,
           covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(a, y) AS ay, covar_pop(b, y) AS "by", covar_pop(c, y) AS cy
    FROM training_sets GROUP BY name, penalty
),
fits AS (
    SELECT name, penalty, days, my,
           aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det,
           (ay * (bb * cc - bc * bc) - ab * ("by" * cc - bc * cy) + ac * ("by" * bc - bb * cy))
               / det AS per_a,
           (aa * ("by" * cc - bc * cy) - ay * (ab * cc - bc * ac) + ac * (ab * cy - "by" * ac))
               / det AS per_b,
           (aa * (bb * cy - "by" * bc) - ab * (ab * cy - "by" * ac) + ay * (ab * bc - bb * ac))
               / det AS per_c,
           my - per_a * ma - per_b * mb - per_c * mc AS intercept
    FROM moments
),
scored_plans AS (
    SELECT spend_plans.*,
           CASE WHEN isfinite(total_spend) THEN intercept + per_a * total_spend
                + per_b * total_clicks + per_c * total_conversions END AS predicted_roas
    FROM spend_plans JOIN fits ON name = 'all'
),

-- The records of all delivered files, with their fields and their first fault.
delivered AS (
    SELECT 'landing' AS source, 'transactions' AS feed, 4 AS width, * FROM landing_transactions
    UNION ALL SELECT 'landing', 'marketing', 5, * FROM landing_marketing
    UNION ALL SELECT 'unchecked', 'transactions', 4, * FROM unchecked_transactions
    UNION ALL SELECT 'unchecked', 'marketing', 5, * FROM unchecked_marketing
),
records AS (
    SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS written,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN written] AS fields,
           CASE WHEN array_to_string(written, ',') <> line OR len(fields) <> width THEN 'bad_shape'
                WHEN fields[1] IS NULL THEN 'missing_id'
                WHEN NOT regexp_full_match(fields[7 - width],
                                           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                  OR width = 5 AND list_bool_or([
                         NOT regexp_full_match(text, '[+-]?\d+') OR try_cast(text AS BIGINT) IS NULL
                         FOR text IN fields[3:4] IF text IS NOT NULL])
                THEN 'bad_number' END AS reason
    FROM delivered WHERE line_no > 1 AND line <> ''
)
