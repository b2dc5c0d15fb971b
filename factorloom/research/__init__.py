"""Historical analysis of factors, scores and portfolios."""
