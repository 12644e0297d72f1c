SELECT quarter_id, token, count(*) AS n_mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter_id) AS share,
       (share > 0.010592)::BIGINT AS high_risk_drug
FROM raw_tokens
GROUP BY quarter_id, token
