SELECT variable_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM enriched_values
GROUP BY variable_name
