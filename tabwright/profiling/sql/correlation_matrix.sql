-- uses: upload_pairs
select column_a, column_b, n_pairs, r from upload_pairs where table_name = 'assays' and column_a != 'sample_id'
