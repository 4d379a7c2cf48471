"""The reports, snapshot loads and building-block queries, each beside the SQL that states its result."""
