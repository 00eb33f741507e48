-- Once all lines have arrived, the draft is the mean-based order.
SELECT * FROM $mean_purchase_run
