-- uses: scored_columns, upload_pairs
select 'scope' as topic, null::varchar as column_name, null::varchar as detail, count(*)::double as measure,
    if(count(*) > 500, 'robust', 'small') as verdict
from purchases
union all
select 'missing', if(avg(missing_pct) < 5, null, first(column_name order by missing_count desc, column_no)), null,
    avg(missing_pct), case when avg(missing_pct) < 1 then 'excellent' when avg(missing_pct) < 5 then 'acceptable'
        else 'poor' end
from upload_columns where table_name = 'purchases'
union all (
    select 'metric', column_name, null, 100 * variation, null
    from scored_columns where is_number order by score desc, column_no limit 1
) union all (
    select 'dominant', column_name, top_text, 100 * top_count / n_rows as share, if(share > 50, 'risk', 'monitor')
    from scored_columns where not is_number and share > 30 and 100 * (top_count - bottom_count) / n_rows >= 5
    order by column_no limit 1
) union all (
    select 'correlation', column_a, column_b, r,
        case when abs(r) > 0.5 then 'strong' when abs(r) > 0.2 then 'moderate' else 'none' end
    from upload_pairs where table_name = 'purchases' and r is not null order by abs(r) desc, no_a, no_b limit 1
) union all (
    select 'outliers', column_name, null, 100 * n_outliers / n_rows as share, null
    from scored_columns where q75 > q25 and share > 5 order by column_no limit 1
)
