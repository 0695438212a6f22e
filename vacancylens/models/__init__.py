"""Models trained on job adverts: classifiers, estimators, a forecast, a pay index and search term discovery."""
