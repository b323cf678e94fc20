-- Exploration features left-joined to labels; 'Yes' -> 1, 'No' -> 0, else NULL.
SELECT f.*,
       CASE WHEN l.PotentialFraud = 'Yes' THEN 1 WHEN l.PotentialFraud = 'No' THEN 0 END::INTEGER AS PotentialFraud
FROM ({{exploration_features}}) f
LEFT JOIN provider_labels l ON f.Provider = l.Provider
