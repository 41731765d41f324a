-- Whether t_avg is in the rule's temperature band.
((temperature_min = -999 OR t_avg >= temperature_min) AND (temperature_max = -999 OR t_avg <= temperature_max)) IS TRUE
