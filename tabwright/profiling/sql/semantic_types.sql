-- uses: upload_columns
select table_name, column_name, semantic_type, n_unique, unique_ratio from upload_columns
