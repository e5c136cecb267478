-- uses: class_log, value_log, upload_columns
with log as (
    select 'classification' as task_type, model_name, row_no, (actual = predicted)::int as hit, null as actual,
        null as abs_error
    from class_log
    union all
    select 'regression', model_name, row_no, null, actual, abs_error from value_log
), cuts as (
    select table_name, column_name, list_sort(list_distinct([min_value, q25, median, q75, max_value])) as edges
    from upload_columns
    where table_name = 'purchases' and n_unique > 5
        and column_name in ('total_sales', 'quantity', 'unit_price', 'discount', 'shipping_cost', 'delivery_days')
), placed as (
    select row_no, column_name, greatest(1, len([e for e in edges if e < x]))::int as segment_no,
        edges[segment_no] as low_edge, edges[segment_no + 1] as high_edge
    from upload_cells join cuts using (table_name, column_name)
    where x is not null
), scores as (
    select task_type, model_name, column_name, segment_no, low_edge, high_edge, count(*) as n_rows,
        coalesce(avg(hit), if(min(actual) = max(actual), 0, 1 - avg(abs_error ** 2) / var_pop(actual))) as score
    from (from log join placed using (row_no) union all by name from log)
    group by all
)
select *, max(score) filter (column_name is null) over (partition by task_type, model_name) as overall_score,
    overall_score - score as gap, gap > 0.1 as is_problem
from scores
qualify column_name is not null and n_rows >= 10 and (task_type, column_name) != ('regression', 'delivery_days')
