SELECT column_name, missing_ratio FROM {{missing_profile}} WHERE missing_ratio > 0.5
