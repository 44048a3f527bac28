"""Batch jobs over whole tables; each public function takes (spark, tables_dir)."""
