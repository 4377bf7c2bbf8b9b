-- The ten exact fill-in medians.
SELECT * FROM {{_training_medians}} q
