-- uses: requests=logged_requests, windowed=tumbling_windows, strict_features
SELECT * FROM strict_features
