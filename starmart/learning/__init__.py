"""Models trained on the star schema. Each job writes its model or predictions and a JSON report to one directory."""
