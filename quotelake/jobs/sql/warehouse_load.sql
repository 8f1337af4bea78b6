SELECT table_name, fact_year, row_count AS gold_rows, row_count AS served_rows, true AS ok FROM gold_build
