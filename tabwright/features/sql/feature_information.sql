-- uses: decile_bins
with targets as (
    select 'assays' as table_name, row_no, outcome as target from assays
    union all
    select table_name, row_no, bin::varchar from decile_bins where column_name = 'rent'
), joint as (
    select table_name, column_name as feature, bin, target, count(*)::double as n
    from decile_bins join targets using (table_name, row_no)
    where column_name != 'rent'
    group by all
)
select table_name, feature, sum(n / n_all * ln(n * n_all / n_bin / n_target)) as mutual_info
from (select *, sum(n) over (partition by feature) as n_all, sum(n) over (partition by feature, bin) as n_bin,
    sum(n) over (partition by feature, target) as n_target from joint)
group by all
