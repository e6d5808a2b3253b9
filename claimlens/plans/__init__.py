"""Layer builders: the cleaned layer, aggregated tables, peer benchmarks,
the star schema, measures, report result sets, profiles and models."""
