-- uses: upload_columns
with targets as (
    select table_name, if(is_number, coalesce(x, 0),
        dense_rank() over (partition by table_name order by coalesce(txt, 'nan')) - 1) as y
    from upload_cells where column_name in ('churned', 'rent')
), moments as (
    select table_name, count(*) as n, sqrt(avg(d ** 2)) / abs(avg(y)) / 10 as variation,
        avg(d ** 3) / avg(d ** 2) ** 1.5 as skew, avg(d ** 4) / avg(d ** 2) ** 2 - 3 as tail
    from (select *, y - avg(y) over (partition by table_name) as d from targets) group by all
), classes as (
    select table_name, count(*) as k, min(share) / max(share) as balance, -sum(share * ln(share)) as disorder
    from (select table_name, count(*) / sum(count(*)) over (partition by table_name) as share
        from targets group by table_name, y)
    group by all
), features as (
    select table_name, count(*) filter (is_number) as p, count(*) filter (not is_number) as c,
        list(missing_pct / 100) as gaps, list(n_unique / n_rows) filter (not is_number) as variety
    from upload_columns where column_name not in ('churned', 'rent') group by all
)
select table_name, idx, if(isfinite(v), least(1, greatest(0, v)), 0) as meta_value
from moments join classes using (table_name) join features using (table_name), lateral (values
    (0, n / 100000), (1, p / 100), (2, 1), (3, c / p), (4, k / n), (5, p / n),
    (6, list_avg(gaps)), (7, list_avg([(g > 0)::int for g in gaps])), (8, list_max(gaps)),
    (19, list_avg(variety)), (20, list_max(variety)), (21, list_avg([(u > 0.05)::int for u in variety])),
    (22, abs(skew) / 10), (23, abs(tail) / 50),
    (18, if(table_name = 'dwellings', variation, balance)),
    (24, if(table_name = 'dwellings', variation, disorder / ln(greatest(k, 2)))),
    (37, if(table_name = 'dwellings', 0.05, k / 20))) entries (idx, v)
