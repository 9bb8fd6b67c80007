"""Full refresh jobs that build the raw table, star schema and marts from CSV files."""
