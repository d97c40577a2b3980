"""Table-level jobs: cleaning, the star schema, the warehouse build and reports."""
