-- uses: upload_cells, upload_values
-- Every statistic of every upload column that the reports build on.
with of_cells as (
    select table_name, column_name, column_no, kind, is_number, count(*) as n_rows, count(txt) as n_present,
        sum(x) as total, if(min(x) = max(x), min(x), avg(x)) as mean, stddev_samp(x) as std,
        min(x) as min_value, max(x) as max_value,
        quantile_cont(x, 0.25) as q25, quantile_cont(x, 0.5) as median, quantile_cont(x, 0.75) as q75,
        count_if(regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and trimmed not like '0000%'
            and try_cast(trimmed as date) is not null) as n_dates,
        avg(len(regexp_extract_all(txt, '[^\t-\r\x85\pZ]+'))) as words
    from upload_cells
    group by all
), centred as (
    select table_name, column_name,
        case when count(x) < 3 then null when min(x) = max(x) then 0 else skewness(x - mean) end as skewness,
        case when count(x) < 4 then null when min(x) = max(x) then 0 else kurtosis(x - mean) end as kurtosis,
        count(*) filter (x < q25 - 1.5 * (q75 - q25) - 1e-9 or x > q75 + 1.5 * (q75 - q25) + 1e-9) as n_outliers
    from upload_cells join of_cells using (table_name, column_name)
    group by all
), of_values as (
    select table_name, column_name, count(*) as n_values, max(n) as top_count, min(n) as bottom_count,
        first(txt order by n desc, x, txt) as top_text
    from upload_values
    group by all
)
select *, coalesce(n_values, 0) as n_unique, n_rows - n_present as missing_count,
    100 * (n_rows - n_present) / n_rows as missing_pct,
    coalesce(n_values / n_present, 0) as unique_ratio,
    100 * (top_count - bottom_count) / n_present as spread_pct,
    case when kind = 'timestamp' then 'datetime'
        when kind = 'boolean' then 'binary'
        when kind = 'integer' and unique_ratio > 0.9
            and regexp_full_match(lower(column_name), '.*id|id_.*|index|key|row|no|num|number') then 'id'
        when is_number and n_unique <= 20 and unique_ratio < 0.05 then 'categorical'
        when is_number then 'numeric'
        when n_dates > 0.95 * n_present then 'datetime'
        when unique_ratio > 0.95 then 'id'
        when words > 5 then 'text'
        else 'categorical' end as semantic_type
from of_cells join centred using (table_name, column_name) left join of_values using (table_name, column_name)
