-- Whether h_avg is in the rule's humidity band.
((humidity_min = -999 OR h_avg >= humidity_min) AND (humidity_max = -999 OR h_avg <= humidity_max)) IS TRUE
