"""Generic DataFrame operators: merges, checks, lookups, budgets, links and crawling."""
