-- uses: requests=logged_requests, windowed=sliding_windows, standard_features
SELECT * EXCLUDE (variant, buffers) FROM standard_features
