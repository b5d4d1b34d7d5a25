"""Features, regression models and error reports for predicting the client's demand in pounds."""
