-- uses: upload_columns, upload_pairs
with measured as (
    select table_name, count(*) filter (kind in ('string', 'boolean'))::int as n_categorical,
        count(*) filter (kind in ('string', 'boolean') and n_unique > 1 and spread_pct < 3)::int as n_uniform,
        avg(missing_pct) as gaps, max(n_rows) as n
    from upload_columns group by all
)
select table_name, n_categorical, n_uniform, n_uniform > n_categorical / 2 as is_likely_synthetic, max_abs_r,
    coalesce(max_abs_r < 0.15, false) as no_correlations, gaps as missing_pct,
    100 - 20 * is_likely_synthetic::int - 15 * (gaps > 20)::int - 10 * (n < 50)::int as quality_score
from measured join (select table_name, max(abs(r)) as max_abs_r from upload_pairs group by all) using (table_name)
