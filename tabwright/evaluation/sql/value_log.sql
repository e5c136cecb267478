select distinct *, abs(actual - predicted) as abs_error
from value_predictions
where isfinite(actual) and isfinite(predicted)
