-- uses: scored_columns, scatter_trendline
with specs as (
    select spec_id, insight_type, aggregation, nullif(x_column, '') as x_name, nullif(y_column, '') as y_name
    from chart_specs
), cells as (
    select * from upload_cells where table_name = 'purchases'
), results as (
    select spec_id, case aggregation when 'mean' then avg(ys.x) when 'count' then count(ys.x)
        when 'median' then median(ys.x) else coalesce(sum(ys.x), 0) end as y
    from specs
    join cells xs on xs.column_name = x_name and xs.txt is not null
    join cells ys on ys.column_name = y_name and ys.is_number and ys.row_no = xs.row_no
    where insight_type in ('ranking', 'composition', 'comparison')
    group by spec_id, aggregation, xs.txt
), groupings as (
    select spec_id, max(y) - min(y) as gap, avg(y) as mean_y, sum(y) as total_y
    from results group by all having count(*) > 1
), reasons as (
    select spec_id, case
        when x_name not in (select column_name from cells) or y_name not in (select column_name from cells)
            then 'unknown_column'
        when insight_type = 'correlation' and abs(r) < 0.15 then 'weak_correlation'
        when mean_y > 0 and gap / mean_y < 0.05 then 'uniform'
        when total_y > 0 and gap / total_y < 0.03 then 'small_lead'
        when variation < 0.01 then 'no_variance'
        when n_unique <= 2 then 'few_values'
        else 'ok' end as reason
    from specs
    left join scatter_trendline using (spec_id)
    left join groupings using (spec_id)
    left join scored_columns on insight_type = 'distribution' and is_number and column_name = coalesce(x_name, y_name)
)
select spec_id, reason = 'ok' as is_significant, reason from reasons
