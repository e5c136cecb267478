-- uses: upload_columns
select table_name, column_name, warning, measure::double as measure
from upload_columns, lateral (values
    ('mostly_missing', missing_pct > 50, missing_pct),
    ('often_missing', missing_pct > 20 and missing_pct <= 50, missing_pct),
    ('high_cardinality', semantic_type = 'categorical' and n_unique > 100, n_unique),
    ('constant', n_unique = 1, n_unique),
    ('identifier', semantic_type = 'id', n_unique)) checks (warning, applies, measure)
where applies
