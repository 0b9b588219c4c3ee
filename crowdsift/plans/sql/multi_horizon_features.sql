-- uses: windowed=horizon_windows, standard_features
SELECT variant AS horizon, * EXCLUDE (variant, buffers) FROM standard_features
