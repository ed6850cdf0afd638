SELECT upper(trim(split_part(campaign_id, '|', 1), ' ')) AS canonical_id, campaign_id,
       count(*) AS row_count, sum(ad_spend) AS total_spend,
       count(*) OVER (PARTITION BY canonical_id) AS spellings,
       (sum(count(*)) OVER (PARTITION BY canonical_id))::BIGINT AS campaign_rows
FROM marketing
GROUP BY campaign_id
QUALIFY spellings > 1
