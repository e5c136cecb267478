-- uses: upload_columns
with fences as (
    select table_name, column_name, q25 - 1.5 * (q75 - q25) as lower_bound, q75 + 1.5 * (q75 - q25) as upper_bound,
        n_outliers, 100 * n_outliers / n_rows as outlier_pct,
        case when n_outliers = 0 then 'none' when outlier_pct < 5 then 'clipped' else 'kept' end as treatment
    from upload_columns
    where table_name = 'purchases' and (kind = 'double' or column_name = 'quantity')
), treated as (
    select fences.* exclude (table_name),
        if(treatment = 'clipped', least(greatest(x, lower_bound), upper_bound), x) as x
    from fences join upload_cells using (table_name, column_name)
    where x is not null
)
select * exclude (x), min(x) as min_after, avg(x) as mean_after, max(x) as max_after from treated group by all
