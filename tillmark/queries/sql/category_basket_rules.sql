WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, lower(trim(product_category, ' ')) AS item
    FROM order_lines SEMI JOIN kept USING (order_id)
    WHERE isfinite(amount) AND amount > 0 AND trim(product_category, ' ') <> ''
),
subsets AS (
    SELECT order_id, [item] AS held FROM items
    UNION ALL
    SELECT order_id, list_append(held, item) FROM subsets JOIN items USING (order_id)
    WHERE item > held[-1]
),
counts AS (SELECT held, count(*) AS n FROM subsets GROUP BY held),
rules AS (
    SELECT held, unnest(held) AS consequent, n, total
    FROM counts, (SELECT count(DISTINCT order_id) AS total FROM items)
    WHERE n >= 5 AND 1000 * n >= total
)
SELECT given.held AS antecedent, consequent, rules.n AS baskets, rules.n / given.n AS confidence,
       confidence / (alone.n / total) AS lift
FROM rules
JOIN counts AS given ON given.held = [item FOR item IN rules.held IF item <> consequent]
JOIN counts AS alone ON alone.held = [consequent]
