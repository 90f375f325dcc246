"""The postpaid churn mart and its feature groups, as of a snapshot date."""
