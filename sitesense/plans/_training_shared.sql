-- All labelled rows with the shared features.
WITH shared_input AS {{_labelled_examples}}
SELECT * FROM {{_shared_features}} s
