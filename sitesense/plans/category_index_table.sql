-- Category index of every training category value.
SELECT * FROM {{_category_index}} q
