select distinct * from class_predictions where actual is not null and predicted is not null
