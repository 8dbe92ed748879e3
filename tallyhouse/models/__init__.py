"""Spark ML models of attrition, sales and customers. Training and scoring are both distributed."""
