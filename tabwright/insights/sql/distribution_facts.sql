-- uses: scored_columns
select column_name, min_value, max_value, mean, median, std, (mean - median) / (std + 1e-9) as lean,
    case when lean > 0.3 then 'right_skewed' when lean < -0.3 then 'left_skewed' else 'symmetric' end as shape,
    n_outliers, 100 * n_outliers / n_rows as outlier_pct,
    row_number() over (order by variation desc, column_no) = 1 as is_widest
from scored_columns
where kind = 'double' and n_present >= 2
