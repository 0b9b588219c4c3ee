-- uses: requests=logged_requests, windowed=tumbling_windows, standard_features
SELECT * EXCLUDE (variant, buffers) FROM standard_features
