"""Statistical and machine learning models of conversion, price, demand and customer behaviour."""
