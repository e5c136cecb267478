-- uses: feature_information
select feature, mutual_info, (row_number() over (order by round(mutual_info, 9) desc, feature))::int as rank_no,
    deciles[1] as p10, deciles[5] as p50, deciles[9] as p90
from feature_information join (select distinct column_name as feature, deciles from decile_bins) using (feature)
where table_name = 'dwellings'
