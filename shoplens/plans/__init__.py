"""Query plans over the stored tables: each function takes (spark, root) and
returns a lazy DataFrame; jobs that write tables live in ``plans.jobs``."""
