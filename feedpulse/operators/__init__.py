"""DataFrame → DataFrame operators: cleaning, term extraction, facts, reports, tables."""
