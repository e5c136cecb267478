-- uses: standardized_cells
with cells as (
    select * from standardized_cells where table_name = 'assays'
), smoothing as (
    select 1e-9 * max(v) from (select var_pop(z) as v from cells where label is not null group by column_name)
), fitted as (
    select label as predicted, column_name, count(*) as n, avg(z) as m, var_pop(z) + (from smoothing) as v
    from cells
    where label is not null
    group by label, column_name
), likelihoods as (
    select row_no, predicted, ln(max(n)) - sum(ln(v) + (z - m) ** 2 / v) / 2 as score
    from cells join fitted using (column_name)
    group by row_no, predicted
)
select row_no, first(predicted order by score desc, predicted) as predicted, 1 / sum(exp(score - best)) as confidence
from (select *, max(score) over (partition by row_no) as best from likelihoods)
group by row_no
