"""Monthly subscriber base movements: overall, by cohort and by dealer."""
