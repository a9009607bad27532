"""The sales star schema: an insert-only order fact table with date and SCD Type 2 rep dimensions."""
