-- Chronic-condition count per patient record (2 reads as 0, NULLs skipped).
SELECT BeneID, DOB,
       (coalesce(CASE WHEN ChronicCond_Alzheimer = 2 THEN 0 ELSE ChronicCond_Alzheimer END, 0)
      + coalesce(CASE WHEN ChronicCond_HeartFailure = 2 THEN 0 ELSE ChronicCond_HeartFailure END, 0)
      + coalesce(CASE WHEN ChronicCond_KidneyDisease = 2 THEN 0 ELSE ChronicCond_KidneyDisease END, 0)
      + coalesce(CASE WHEN ChronicCond_Cancer = 2 THEN 0 ELSE ChronicCond_Cancer END, 0)
      + coalesce(CASE WHEN ChronicCond_Pulmonary = 2 THEN 0 ELSE ChronicCond_Pulmonary END, 0)
      + coalesce(CASE WHEN ChronicCond_Depression = 2 THEN 0 ELSE ChronicCond_Depression END, 0)
      + coalesce(CASE WHEN ChronicCond_Diabetes = 2 THEN 0 ELSE ChronicCond_Diabetes END, 0)
      + coalesce(CASE WHEN ChronicCond_IschemicHeart = 2 THEN 0 ELSE ChronicCond_IschemicHeart END, 0)
      + coalesce(CASE WHEN ChronicCond_Osteoporosis = 2 THEN 0 ELSE ChronicCond_Osteoporosis END, 0)
      + coalesce(CASE WHEN ChronicCond_Arthritis = 2 THEN 0 ELSE ChronicCond_Arthritis END, 0)
      + coalesce(CASE WHEN ChronicCond_Stroke = 2 THEN 0 ELSE ChronicCond_Stroke END, 0))::BIGINT
       AS num_chronic_conditions
FROM beneficiaries
