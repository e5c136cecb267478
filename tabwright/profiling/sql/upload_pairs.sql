-- uses: upload_cells
-- The correlation of every pair of number columns of an upload.
select a.table_name, a.column_name as column_a, b.column_name as column_b, a.column_no as no_a, b.column_no as no_b,
    count(a.x + b.x) as n_pairs, nullif(corr(a.x, b.x), 'nan'::double) as r
from upload_cells a join upload_cells b using (table_name, row_no)
where a.is_number and b.is_number and a.column_no < b.column_no
group by all
