-- Whether t_avg and h_avg fire the rule.
${humidity_passes} AND ${temperature_passes}
