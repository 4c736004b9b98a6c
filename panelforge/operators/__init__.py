"""General DataFrame -> DataFrame operators: reshaping, panels and spine joins, checks and profiles."""
