-- uses: feature_information
with pairs as (
    select a.column_name as earlier, b.column_name as feature, nullif(corr(a.x, b.x), 'nan'::double) as r
    from decile_bins a join decile_bins b using (table_name, row_no)
    where table_name = 'assays' and a.column_name < b.column_name
    group by all
), copies as (
    select feature, min(earlier) as correlated_with from pairs where abs(r) > 0.95 group by all
)
select feature,
    case when correlated_with is not null then 'correlated'
        when row_number() over (partition by correlated_with is null
            order by round(information.mutual_info, 9) desc, feature) <= 50 then 'selected'
        else 'cut' end as status,
    correlated_with, if(correlated_with is null, information.mutual_info, null) as mutual_info
from feature_information information left join copies using (feature)
where table_name = 'assays'
