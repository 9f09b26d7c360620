-- What great_circle stands for: the arcseconds between two positions, by the haversine formula.
3600 * degrees(2 * asin(sqrt(least(1,
    pow(sin(radians({1} - {3}) / 2), 2)
    + sin(radians(90 - abs({1}))) * sin(radians(90 - abs({3})))
        * pow(sin(radians(
            {0} % 360 - {2} % 360 - 360 * round(({0} % 360 - {2} % 360) / 360)
        ) / 2), 2)
))))
