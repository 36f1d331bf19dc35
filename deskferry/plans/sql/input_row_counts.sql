-- uses: input_profile
SELECT DISTINCT table_name, row_count FROM input_profile
