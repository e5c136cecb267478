-- uses: upload_columns
select table_name, column_name, issue, severity, measure
from upload_columns, lateral (values
    ('extreme_high_outlier', 'high', q75 > q25 and max_value > q75 + 3 * (q75 - q25), max_value),
    ('extreme_low_outlier', 'high', q75 > q25 and min_value < q25 - 3 * (q75 - q25), min_value),
    ('high_variability', 'medium', abs(std / nullif(mean, 0)) > 2, abs(std / mean)),
    ('dominant_value', 'low', n_unique > 1 and top_count / n_rows > 0.5, top_count / n_rows)
) checks (issue, severity, applies, measure)
where semantic_type = 'numeric' and applies
