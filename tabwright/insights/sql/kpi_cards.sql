-- uses: scored_columns
with metrics as (
    select *, case when regexp_matches(column_name, 'sales|total|cost') then 1
        when regexp_matches(column_name, 'rating|price') then 2
        when regexp_matches(column_name, 'count|quantity') then 3 else 4 end as cue
    from scored_columns
    where is_number and score > 0
), cards as (
    select row_number() over (order by cue, score desc, column_no) as turn,
        if(cue in (1, 3) or cue = 4 and total > 100 * mean, 'sum', 'mean') as measure, column_name,
        if(measure = 'sum', coalesce(total, 0), mean) as kpi_value
    from metrics
    qualify cue < 4 or turn <= 4
    union all
    select 0, 'records', null, count(*) from purchases
    union all
    select 1000, 'completeness', null, 100 - avg(missing_pct) from upload_columns where table_name = 'purchases'
)
select (row_number() over (order by turn))::int as place, measure, column_name, kpi_value from cards qualify place <= 6
