-- needs: dim_training_candidates
SELECT * FROM dim_training_candidates WHERE coalesce(length(rtrim(training_category, ' ')), 0) <= 50
