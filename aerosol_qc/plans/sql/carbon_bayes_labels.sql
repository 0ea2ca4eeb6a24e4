FROM bayes_predictions ANTI JOIN fullest USING (stationcode)
