"""Jobs: each public function takes ``(spark, data_dir)``, reads the raw
tables of that folder and returns one result DataFrame."""
