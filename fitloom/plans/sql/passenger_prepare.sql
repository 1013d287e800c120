SELECT passenger_id, split, survived, list(scaled ORDER BY slot) AS features
FROM ${passenger_feature_values}
GROUP BY ALL
