SELECT * FROM cleaned_bronze
